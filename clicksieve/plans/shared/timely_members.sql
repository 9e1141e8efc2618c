-- Window members whose window had not closed under the events of two or more batches before.
-- uses: half_day_members
WITH cutoffs AS (
    SELECT
        batch_no,
        max(max(sent)) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
            - 60 AS cutoff
    FROM half_day_members
    GROUP BY batch_no
)
SELECT * FROM half_day_members JOIN cutoffs USING (batch_no) WHERE cutoff IS NULL OR ends > cutoff

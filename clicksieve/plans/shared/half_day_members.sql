-- Window members with the number of their half-day of arrival among the non-empty ones.
-- uses: window_members
SELECT *, dense_rank() OVER (ORDER BY floor(arrived / 43200)) - 1 AS batch_no FROM window_members

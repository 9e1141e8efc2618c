-- uses: half_day_verdicts
SELECT ip, window_end, batch_no, is_bot, amount, relabelled
FROM half_day_verdicts
QUALIFY is_bot <> lag(is_bot, 1, false) OVER (PARTITION BY ip, window_end ORDER BY batch_no)

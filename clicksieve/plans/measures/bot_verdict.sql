-- uses: judged_windows
SELECT ip, window_end, is_bot FROM judged_windows

-- uses: judged_windows
SELECT ip, window_end, amount FROM judged_windows

-- uses: judged_windows
SELECT ip, window_end, clicks, views FROM judged_windows

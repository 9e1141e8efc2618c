-- uses: judged_windows
SELECT ip, window_end, rate FROM judged_windows

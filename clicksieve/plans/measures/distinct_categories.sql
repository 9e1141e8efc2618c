-- uses: judged_windows
SELECT ip, window_end, categories FROM judged_windows

-- uses: window_members
SELECT DISTINCT ip, window_end FROM window_members

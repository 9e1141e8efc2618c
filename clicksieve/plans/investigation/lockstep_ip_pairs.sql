-- uses: lockstep_pairs
SELECT * FROM lockstep_pairs

-- uses: current_labels
SELECT * FROM current_labels

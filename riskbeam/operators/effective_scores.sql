-- uses: effective_rows
SELECT * FROM effective_rows

-- uses: suppress_ignored
SELECT * FROM suppress_ignored

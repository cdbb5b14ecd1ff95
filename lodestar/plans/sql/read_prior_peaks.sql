-- uses: prior
SELECT * FROM prior_typed

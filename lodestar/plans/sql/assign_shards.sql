-- uses: shards
SELECT * FROM shards

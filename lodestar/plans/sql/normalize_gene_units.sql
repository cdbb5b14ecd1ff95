-- uses: genes
SELECT * FROM ann

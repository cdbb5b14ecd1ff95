-- uses: genes
SELECT * FROM ann_raw

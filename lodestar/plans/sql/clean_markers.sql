-- uses: flat
SELECT marker_id, chr, pos, marker_ord FROM flat WHERE pos IS NOT NULL

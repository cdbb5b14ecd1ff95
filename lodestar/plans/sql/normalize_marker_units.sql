-- uses: markers
SELECT marker_id, chr, pos, marker_ord FROM mk

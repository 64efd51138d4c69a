-- uses: first_listings
SELECT * FROM first_listings ANTI JOIN trades USING (ref_id)

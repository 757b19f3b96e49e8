-- uses: register
first_listing AS (
  SELECT cle_bdf, min(i) AS fl FROM listings WHERE is_direct = 1 OR i <= DATE '2025-06-30' GROUP BY cle_bdf)
SELECT st.cle_bdf, st.s AS date_surveillance, st.due AS due_date,
  CASE WHEN pr.cle_bdf IS NOT NULL THEN 'promoted'
       WHEN st.next_s < st.due THEN 'restarted'
       WHEN fl.fl < st.due THEN 'blocked'
       ELSE 'pending' END AS outcome
FROM starts st
LEFT JOIN promo pr ON pr.cle_bdf = st.cle_bdf AND pr.s = st.s AND pr.i <= DATE '2025-06-30'
LEFT JOIN first_listing fl ON fl.cle_bdf = st.cle_bdf

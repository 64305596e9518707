WITH sc AS (
  SELECT product_group, company,
    avg(CAST(list_price AS DECIMAL(38,6)))::DOUBLE AS avg_list_price,
    avg(CAST(offer_price AS DECIMAL(38,6)))::DOUBLE AS avg_offer_price,
    coalesce(sum(units), 0)::DOUBLE AS total_units,
    avg(CAST(longevity_years AS DECIMAL(38,6)))::DOUBLE AS avg_longevity,
    avg(CAST(warranty_years AS DECIMAL(38,6)))::DOUBLE AS avg_warranty,
    avg(CASE WHEN mri IS NOT NULL THEN (mri = 'Y')::INT END)::DOUBLE AS mri_share,
    avg(CASE WHEN remote_monitoring IS NOT NULL THEN (remote_monitoring = 'Y')::INT END)::DOUBLE AS remote_share,
    avg(CASE WHEN registration_status IS NOT NULL THEN (registration_status = 'Registered')::INT END)::DOUBLE AS registered_share
  FROM proposals GROUP BY product_group, company), rk AS (SELECT *, rank() OVER (PARTITION BY product_group ORDER BY avg_list_price ASC NULLS LAST, CASE WHEN avg_list_price IS NULL THEN company END ASC NULLS LAST)::BIGINT AS rank_list_price, rank() OVER (PARTITION BY product_group ORDER BY avg_offer_price ASC NULLS LAST, CASE WHEN avg_offer_price IS NULL THEN company END ASC NULLS LAST)::BIGINT AS rank_offer_price, rank() OVER (PARTITION BY product_group ORDER BY total_units DESC NULLS LAST, CASE WHEN total_units IS NULL THEN company END ASC NULLS LAST)::BIGINT AS rank_units, rank() OVER (PARTITION BY product_group ORDER BY avg_longevity DESC NULLS LAST, CASE WHEN avg_longevity IS NULL THEN company END ASC NULLS LAST)::BIGINT AS rank_longevity, rank() OVER (PARTITION BY product_group ORDER BY avg_warranty DESC NULLS LAST, CASE WHEN avg_warranty IS NULL THEN company END ASC NULLS LAST)::BIGINT AS rank_warranty, rank() OVER (PARTITION BY product_group ORDER BY mri_share DESC NULLS LAST, CASE WHEN mri_share IS NULL THEN company END ASC NULLS LAST)::BIGINT AS rank_mri, rank() OVER (PARTITION BY product_group ORDER BY remote_share DESC NULLS LAST, CASE WHEN remote_share IS NULL THEN company END ASC NULLS LAST)::BIGINT AS rank_remote, rank() OVER (PARTITION BY product_group ORDER BY registered_share DESC NULLS LAST, CASE WHEN registered_share IS NULL THEN company END ASC NULLS LAST)::BIGINT AS rank_registered FROM sc), rs AS (SELECT *, (rank_list_price + rank_offer_price + rank_units + rank_longevity + rank_warranty + rank_mri + rank_remote + rank_registered)::BIGINT AS combined_score FROM rk)
SELECT product_group, company, rank_list_price, rank_offer_price, rank_units, rank_longevity, rank_warranty, rank_mri, rank_remote, rank_registered, combined_score FROM rs

WITH moments AS (
  SELECT company, product_code, submitted_at, max_by(struct_pack(price := offer_price, id := proposal_id), proposal_id) AS o
  FROM proposals WHERE company IS NOT NULL AND product_code IS NOT NULL GROUP BY ALL),
ordered AS (
  SELECT company, product_code, submitted_at, o.price AS price, o.id AS id,
    row_number() OVER item AS place, lag(o.price) OVER item AS before
  FROM moments WINDOW item AS (PARTITION BY company, product_code ORDER BY submitted_at)),
starts AS (SELECT * FROM ordered WHERE place = 1 OR before IS DISTINCT FROM price)
SELECT company, product_code, submitted_at AS valid_from, lead(submitted_at) OVER item AS valid_to,
  price AS offer_price, before AS previous_price, id AS proposal_id
FROM starts WINDOW item AS (PARTITION BY company, product_code ORDER BY submitted_at)

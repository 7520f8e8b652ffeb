-- The ten products per customer with the highest summed cosine similarity to what the customer bought.
WITH bought AS (
    SELECT DISTINCT customer_id, i.product.id AS product_id
    FROM (SELECT customer_id, unnest(order_items) AS i FROM staged_events WHERE event_type = 'order_fulfilled')
    WHERE customer_id IS NOT NULL AND i.product.id IS NOT NULL),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
likeness AS (
    SELECT a.product_id, b.product_id AS other, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS similarity
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
    JOIN buyers x ON x.product_id = a.product_id JOIN buyers y ON y.product_id = b.product_id
    GROUP BY a.product_id, b.product_id),
scores AS (
    SELECT b.customer_id, s.other AS product_id, sum(s.similarity) AS score
    FROM bought b JOIN likeness s ON s.product_id = b.product_id
    WHERE NOT EXISTS (FROM bought h WHERE h.customer_id = b.customer_id AND h.product_id = s.other)
    GROUP BY b.customer_id, s.other)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, product_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id) AS rank FROM scores)
WHERE rank <= 10

SELECT
    segment,
    count(*) AS customers,
    count(*) / sum(count(*)) OVER () AS share,
    sum(total_orders)::BIGINT AS total_orders,
    coalesce(sum(total_spend::DECIMAL), 0)::DOUBLE AS total_spend,
    sum(clv_12_months::DECIMAL)::DOUBLE AS clv_12_months
FROM customer_segmentation
GROUP BY segment

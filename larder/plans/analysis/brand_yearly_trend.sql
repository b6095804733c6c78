-- with: cleaned_products
WITH years AS (
    SELECT brands, year, count(*) AS product_count
    FROM cleaned_products
    WHERE brands IS NOT NULL AND year IS NOT NULL
    GROUP BY brands, year
)
SELECT
    this.*,
    this.product_count - coalesce(earlier.product_count, 0) AS yearly_change,
    CAST(sum(this.product_count) OVER (PARTITION BY this.brands ORDER BY this.year) AS BIGINT)
        AS running_count
FROM years AS this
LEFT JOIN years AS earlier ON earlier.brands = this.brands AND earlier.year = this.year - 1

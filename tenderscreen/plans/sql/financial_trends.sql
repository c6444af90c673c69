WITH figures AS (
  SELECT inn, fiscal_year, attribute_type,
         first(amount ORDER BY list_position(['A', 'B', 'C', 'D'], evidence_level) NULLS LAST,
                               observed_on DESC NULLS LAST, amount DESC) AS amount
  FROM firm_records
  WHERE attribute_type IN ('revenue', 'net_profit', 'headcount')
    AND COLUMNS(['inn', 'fiscal_year', 'amount']) IS NOT NULL
  GROUP BY ALL
),
yearly AS (
  PIVOT figures ON attribute_type IN ('revenue', 'net_profit', 'headcount') USING max(amount)
),
compared AS (
  SELECT y.*, b.revenue AS old_revenue, b.net_profit AS old_profit,
         max(y.revenue) OVER (PARTITION BY y.inn ORDER BY y.fiscal_year) AS peak
  FROM yearly y LEFT JOIN yearly b ON b.inn = y.inn AND b.fiscal_year = y.fiscal_year - 1
)
SELECT * EXCLUDE (old_revenue, old_profit, peak),
       if(revenue > 0, 100 * (net_profit / revenue), NULL) AS margin_pct,
       if(old_revenue > 0, 100 * ((revenue - old_revenue) / old_revenue), NULL)
         AS revenue_growth_pct,
       if(old_profit > 0, 100 * ((net_profit - old_profit) / old_profit), NULL)
         AS profit_growth_pct,
       if(peak > 0, 100 * ((peak - revenue) / peak), NULL) AS below_peak_pct
FROM compared

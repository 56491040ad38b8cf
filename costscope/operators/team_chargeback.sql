-- Net cost of every invoice split among the teams named in its labels.
WITH lines AS (
  SELECT row_number() OVER () AS line, billing_account_id, invoice.month AS invoice_month, currency,
         cost + coalesce(list_sum([c.amount for c in credits]), 0) AS net, labels
  FROM billing_export
), tags AS (
  SELECT DISTINCT line, lower(trim(l.value, E' \t\n\r\f\v')) AS team
  FROM (SELECT line, unnest(labels) AS l FROM lines)
  WHERE lower(trim(l.key, E' \t\n\r\f\v')) = 'team' AND trim(l.value, E' \t\n\r\f\v') <> ''
), parts AS (
  SELECT l.*, t.team, l.net / count(*) OVER (PARTITION BY l.line) AS part
  FROM lines l LEFT JOIN tags t USING (line)
), direct AS (
  SELECT billing_account_id, invoice_month, currency, team, sum(part) AS direct_cost
  FROM parts WHERE team IS NOT NULL GROUP BY ALL
), pool AS (
  SELECT billing_account_id, invoice_month, currency, sum(part) AS unlabelled
  FROM parts WHERE team IS NULL GROUP BY ALL
), base AS (
  SELECT billing_account_id, invoice_month, currency, sum(direct_cost) AS base
  FROM direct WHERE direct_cost > 0 GROUP BY ALL
), shares AS (
  SELECT d.*, CASE WHEN d.direct_cost > 0 THEN coalesce(p.unlabelled, 0) * d.direct_cost / b.base ELSE 0 END AS shared_cost
  FROM direct d
  LEFT JOIN pool p USING (billing_account_id, invoice_month, currency)
  LEFT JOIN base b USING (billing_account_id, invoice_month, currency)
  UNION ALL
  SELECT billing_account_id, invoice_month, currency, NULL, 0, unlabelled
  FROM pool ANTI JOIN base USING (billing_account_id, invoice_month, currency)
)
SELECT *, direct_cost + shared_cost AS total_cost FROM shares

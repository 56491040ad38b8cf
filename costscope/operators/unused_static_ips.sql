-- Reserved static addresses without users.
WITH a AS (
  SELECT project_id, split_part(scope, '/', -1) AS scope_name, x.name AS name, x.id AS id, x.address AS address,
         COALESCE(split_part(x.region, '/', -1), '') AS region, x.status AS status, x.address_type AS address_type,
         COALESCE(len(x.users), 0) AS user_count
  FROM (SELECT project_id, scope, unnest(addresses) AS x FROM scoped_addresses)
), addr AS (
  SELECT project_id, scope_name, name, max(id) AS id, max(address) AS address, max(region) AS region,
         max(status) AS status, max(address_type) AS address_type, CAST(max(user_count) AS BIGINT) AS user_count
  FROM a GROUP BY 1, 2, 3
), uip AS (
  SELECT project_id, scope_name, name, address, region, 'RELEASE unused static IP ($0.01/hr charge)' AS recommendation
  FROM addr WHERE status = 'RESERVED' AND user_count = 0
)
SELECT * FROM uip

SELECT set_num, id AS inventory_id, version, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY set_num ORDER BY version DESC NULLS LAST, id DESC) AS r,
         count(*) OVER (PARTITION BY set_num) AS versions
  FROM inventories
) WHERE r = 1

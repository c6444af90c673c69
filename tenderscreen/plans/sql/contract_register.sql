WITH
-- include shared/registry_records
, flat AS (
  SELECT number AS contract_registry_number, eis_url,
         item ->> if(is_flat, 'date_signed', 'Дата') AS date_signed,
         item ->> if(is_flat, 'execution_date', 'ДатаИсп') AS execution_date,
         item ->> if(is_flat, 'price_rub', 'Цена') AS price_rub,
         item ->> if(is_flat, 'region_code', 'РегионКод') AS region_code,
         item ->> if(is_flat, 'customer_inn', '$.Заказ.ИНН') AS customer_inn,
         item ->> if(is_flat, 'customer_kpp', '$.Заказ.КПП') AS customer_kpp,
         item ->> if(is_flat, 'customer_short_name', '$.Заказ.НаимСокр') AS customer_short_name,
         item ->> if(is_flat, 'customer_full_name', '$.Заказ.НаимПолн') AS customer_full_name,
         if(is_flat, item ->> 'suppliers', array_to_string(
           [coalesce(nullif(s ->> 'НаимПолн', ''), nullif(s ->> 'НаимСокр', ''), s ->> 'ФИО', '')
            FOR s IN json_extract(item, '$.Постав[*]')], '; ')) AS suppliers,
         if(is_flat, item ->> 'objects', array_to_string(
           [coalesce(o ->> 'Наим', '') FOR o IN json_extract(item, '$.Объекты[*]')], '; '))
           AS objects
  FROM records WHERE number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY number ORDER BY file_id, place) = 1
)
SELECT * REPLACE (try_cast(price_rub AS DECIMAL(18, 2)) AS price_rub)
FROM (SELECT coalesce(COLUMNS(*), '') FROM flat)

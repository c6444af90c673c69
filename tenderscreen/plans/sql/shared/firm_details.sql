-- Register values in the form in which they are compared.
details AS (
  SELECT * REPLACE (regexp_replace(lower(trim(value, ' ')), ' +', ' ', 'g') AS value,
                    if(evidence_level IN ('A', 'B', 'C', 'D'), evidence_level, NULL)
                      AS evidence_level)
  FROM firm_records WHERE inn IS NOT NULL AND trim(value, ' ') <> ''
),
single_valued AS (FROM details WHERE attribute_type IN ('name', 'director', 'address')),
tying AS (
  FROM details
  WHERE attribute_type IN ('director', 'founder', 'address', 'phone', 'email', 'bank_account')
)

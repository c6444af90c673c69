-- The warning terms on the earliest saved copy of each page.
cards AS (
  SELECT url AS eis_url,
         regexp_replace(lower(first(body ORDER BY downloaded_at NULLS LAST, document_id)),
                        '[\s\v\x{85}\pZ]+', ' ', 'g') AS page
  FROM source_documents WHERE body IS NOT NULL AND url <> '' GROUP BY url
),
hits AS (
  SELECT eis_url,
         [term FOR term IN ['расторг', 'расторжение', 'расторгнут', 'прекращен', 'прекращён',
                            'соглашение о расторжении', 'решение суда о расторжении']
          IF contains(page, term)] AS termination,
         [term FOR term IN ['односторонн', 'отказ заказчика', 'отказ от исполнения',
                            'односторонний отказ заказчика']
          IF contains(page, term)] AS unilateral_refusal,
         [term FOR term IN ['ненадлежащ', 'неисполн', 'существенное нарушение', 'неустойк', 'штраф',
                            'пени', 'уклонени']
          IF contains(page, term)] AS nonperformance
  FROM cards
)

"""Reference SQL (DuckDB dialect) stating what the book-catalogue jobs return."""

DECODED_MESSAGES_SQL = """
WITH m AS (SELECT *, regexp_full_match(coalesce(data, ''), '[A-Za-z0-9+/]*={0,2}')
                     AND length(coalesce(data, '')) % 4 = 0 AS b64 FROM book_messages),
t AS (SELECT *, CASE WHEN b64 AND data <> '' THEN try(decode(from_base64(data))) END AS payload FROM m)
SELECT message_id, publish_time, subscription, attributes, data,
       CASE WHEN data IS NULL OR data = '' THEN 'no_data' WHEN NOT b64 THEN 'bad_base64'
            WHEN payload IS NULL OR NOT json_valid(payload) THEN 'bad_json' ELSE 'ok' END AS status,
       payload
FROM t
"""

DECODE_BOOK_MESSAGES_SQL = f"""
SELECT message_id, publish_time, subscription, status,
       CAST(CASE WHEN status <> 'ok' THEN NULL
                 WHEN json_type(payload) = 'ARRAY' THEN json_array_length(payload)
                 WHEN json_type(payload) = 'OBJECT' THEN 1 END AS INTEGER) AS items
FROM ({DECODED_MESSAGES_SQL})
"""

BESTSELLERS_SQL = f"""
WITH ok AS (SELECT * FROM ({DECODED_MESSAGES_SQL})
            WHERE status = 'ok' AND subscription = 'nyt-bestsellers' AND json_type(payload) = 'ARRAY'),
i AS (SELECT message_id, publish_time, CAST(attributes.ingest_date AS DATE) AS ingest_date,
             unnest(from_json(payload, '[{{"rank":"BIGINT","rank_last_week":"BIGINT","weeks_on_list":"BIGINT",
               "publisher":"VARCHAR","title":"VARCHAR","author":"VARCHAR","primary_isbn13":"VARCHAR",
               "primary_isbn10":"VARCHAR","isbn13":"VARCHAR","isbns":[{{"isbn13":"VARCHAR"}}],
               "_bestseller_date":"VARCHAR","_list_name_from_api":"VARCHAR"}}]')) AS it FROM ok),
c AS (SELECT message_id, publish_time,
             coalesce(nullif(trim(replace(it.primary_isbn13, '-', '')), ''),
                      nullif(trim(replace(it.isbn13, '-', '')), ''),
                      nullif(trim(replace(it.isbns[1].isbn13, '-', '')), '')) AS isbn13,
             TRY_CAST(it._bestseller_date AS DATE) AS bestseller_date, it._list_name_from_api AS list_name,
             it.rank AS rank, ingest_date, it.rank_last_week AS rank_last_week,
             it.weeks_on_list AS weeks_on_list, it.title AS title, it.author AS author,
             it.publisher AS publisher, it.primary_isbn10 AS isbn10
      FROM i)
SELECT isbn13, bestseller_date, list_name, rank, ingest_date, rank_last_week, weeks_on_list, title, author,
       publisher, isbn10
FROM c WHERE isbn13 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY isbn13, bestseller_date, list_name, rank, ingest_date
                           ORDER BY publish_time DESC, message_id DESC) = 1
"""

VOLUMES_SQL = f"""
WITH ok AS (SELECT * FROM ({DECODED_MESSAGES_SQL})
            WHERE status = 'ok' AND subscription = 'google-books' AND json_type(payload) = 'ARRAY'),
i AS (SELECT message_id, publish_time, CAST(attributes.ingest_date AS DATE) AS ingest_date,
             unnest(from_json(payload, '[{{"volumeInfo":{{"title":"VARCHAR","authors":["VARCHAR"],
               "publishedDate":"VARCHAR","pageCount":"BIGINT","categories":["VARCHAR"],
               "averageRating":"DOUBLE","ratingsCount":"BIGINT",
               "industryIdentifiers":[{{"type":"VARCHAR","identifier":"VARCHAR"}}]}},
               "saleInfo":{{"listPrice":{{"amount":"DOUBLE"}}}},"accessInfo":"JSON"}}]')) AS it FROM ok),
c AS (SELECT message_id, publish_time,
             replace(list_filter(it.volumeInfo.industryIdentifiers, lambda x: x.type = 'ISBN_13')[1].identifier,
                     '-', '') AS isbn13,
             it.volumeInfo.averageRating AS average_rating, it.volumeInfo.ratingsCount AS ratings_count,
             ingest_date, it.volumeInfo.title AS title, it.volumeInfo.authors AS authors,
             it.volumeInfo.publishedDate AS published_date, it.volumeInfo.pageCount AS page_count,
             it.volumeInfo.categories AS categories, it.saleInfo.listPrice.amount AS list_price_amount,
             CAST(it.accessInfo AS VARCHAR) AS access_info
      FROM i)
SELECT isbn13, average_rating, ratings_count, ingest_date, title, authors, published_date, page_count,
       categories, list_price_amount, access_info
FROM c WHERE length(isbn13) = 13
QUALIFY row_number() OVER (PARTITION BY isbn13, average_rating, ratings_count, ingest_date
                           ORDER BY publish_time DESC, message_id DESC) = 1
"""

EDITIONS_SQL = f"""
WITH ok AS (SELECT * FROM ({DECODED_MESSAGES_SQL})
            WHERE status = 'ok' AND subscription = 'open-library' AND json_type(payload) = 'ARRAY'),
i AS (SELECT message_id, publish_time, CAST(attributes.ingest_date AS DATE) AS ingest_date,
             unnest(from_json(payload, '[{{"title":"VARCHAR","isbn_13":["VARCHAR"],"authors":[{{"name":"VARCHAR"}}],
               "publish_date":"VARCHAR","number_of_pages":"BIGINT","subjects":["VARCHAR"],
               "cover":{{"small":"VARCHAR","medium":"VARCHAR","large":"VARCHAR"}}}}]')) AS it FROM ok),
c AS (SELECT message_id, publish_time,
             list_filter(list_transform(it.isbn_13, lambda x: nullif(trim(replace(x, '-', '')), '')),
                         lambda x: x IS NOT NULL)[1] AS isbn13,
             ingest_date, it.title AS title,
             list_filter(list_transform(it.authors, lambda a: a.name), lambda n: n IS NOT NULL) AS names,
             it.publish_date AS publish_date, it.number_of_pages AS number_of_pages, it.subjects AS subjects,
             coalesce(it.cover.large, it.cover.medium, it.cover.small) AS cover_url
      FROM i)
SELECT isbn13, ingest_date, title, CASE WHEN len(names) > 0 THEN names END AS author_names, publish_date,
       number_of_pages, subjects, cover_url
FROM c WHERE isbn13 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY isbn13, ingest_date ORDER BY publish_time DESC, message_id DESC) = 1
"""

CATALOGUE_ISBN_SPINE_SQL = f"""
WITH b AS (SELECT DISTINCT isbn13 FROM ({BESTSELLERS_SQL})),
v AS (SELECT DISTINCT isbn13 FROM ({VOLUMES_SQL})),
e AS (SELECT DISTINCT isbn13 FROM ({EDITIONS_SQL})),
a AS (SELECT isbn13 FROM b UNION SELECT isbn13 FROM v UNION SELECT isbn13 FROM e)
SELECT a.isbn13, b.isbn13 IS NOT NULL AS in_bestsellers, v.isbn13 IS NOT NULL AS in_volumes,
       e.isbn13 IS NOT NULL AS in_editions
FROM a LEFT JOIN b ON b.isbn13 IS NOT DISTINCT FROM a.isbn13
       LEFT JOIN v ON v.isbn13 IS NOT DISTINCT FROM a.isbn13
       LEFT JOIN e ON e.isbn13 IS NOT DISTINCT FROM a.isbn13
"""

BOOK_AVAILABILITY_SQL = f"""
WITH b AS (SELECT DISTINCT isbn13, title FROM ({BESTSELLERS_SQL})), v AS ({VOLUMES_SQL})
SELECT b.isbn13, b.title, v.average_rating, v.ratings_count, v.ingest_date,
       v.list_price_amount IS NOT NULL AS has_price,
       coalesce(json_type(v.access_info, '$.webReaderLink') NOT IN ('NULL'), false) AS has_web_reader,
       coalesce(json_extract(v.access_info, '$.epub.isAvailable') = 'true'::JSON, false) AS epub_available
FROM b JOIN v ON v.isbn13 = b.isbn13
"""

GENRE_BOOKS_SQL = f"""
WITH v AS ({VOLUMES_SQL}), b AS ({BESTSELLERS_SQL}),
q AS (SELECT DISTINCT isbn13 FROM v WHERE len(list_filter(categories, lambda c: contains(lower(c), 'fiction'))) > 0),
p AS (SELECT b.* FROM b JOIN q ON q.isbn13 = b.isbn13
      QUALIFY row_number() OVER (PARTITION BY b.isbn13 ORDER BY weeks_on_list DESC NULLS LAST,
                                 list_name NULLS FIRST, bestseller_date NULLS FIRST) = 1)
SELECT isbn13, title, author, weeks_on_list AS max_weeks_on_list
FROM p ORDER BY max_weeks_on_list DESC NULLS LAST, isbn13 LIMIT 100
"""

PENDING_BOOK_ISBNS_SQL = f"""
WITH k AS (SELECT DISTINCT isbn13 FROM ({BESTSELLERS_SQL})),
s AS (SELECT isbn13, MAX(ingest_date) AS last_ingest_date FROM ({VOLUMES_SQL})
      WHERE ingest_date <= DATE '2025-05-25' GROUP BY 1)
SELECT k.isbn13, s.last_ingest_date
FROM k LEFT JOIN s ON s.isbn13 = k.isbn13
WHERE s.last_ingest_date IS NULL OR s.last_ingest_date <= DATE '2025-05-25' - 7
"""

VOLUME_PRICE_GAPS_SQL = f"""
WITH ok AS (SELECT * FROM ({DECODED_MESSAGES_SQL})
            WHERE status = 'ok' AND subscription = 'google-books' AND json_type(payload) = 'ARRAY'),
i AS (SELECT publish_time, CAST(attributes.ingest_date AS DATE) AS ingest_date,
             unnest(from_json(payload, '[{{"volumeInfo":{{"industryIdentifiers":[{{"type":"VARCHAR",
               "identifier":"VARCHAR"}}]}},"saleInfo":{{"listPrice":{{"amount":"DOUBLE",
               "currencyCode":"VARCHAR"}}}}}}]')) AS it FROM ok),
c AS (SELECT publish_time, ingest_date, it.saleInfo.listPrice.amount AS price,
             it.saleInfo.listPrice.currencyCode AS currency_code,
             replace(list_filter(it.volumeInfo.industryIdentifiers, lambda x: x.type = 'ISBN_13')[1].identifier,
                     '-', '') AS isbn13 FROM i),
p AS (SELECT * FROM c WHERE length(isbn13) = 13 AND ingest_date IS NOT NULL AND price IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY isbn13, currency_code, ingest_date
                                 ORDER BY publish_time DESC, price DESC) = 1),
g AS (SELECT *, lag(ingest_date) OVER w AS previous_date, lag(price) OVER w AS previous_price FROM p
      WINDOW w AS (PARTITION BY isbn13, currency_code ORDER BY ingest_date))
SELECT isbn13, currency_code, ingest_date, previous_date, previous_price, price,
       round(price - previous_price, 2) AS price_change
FROM g WHERE price <> previous_price
"""

WITH cells AS (
    SELECT unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date, order_estimated_delivery_date]) AS v FROM raw_orders
    UNION ALL SELECT unnest([review_creation_date, review_answer_timestamp]) FROM raw_order_reviews
    UNION ALL SELECT shipping_limit_date FROM raw_order_items
    UNION ALL SELECT first_contact_date FROM raw_mql
    UNION ALL SELECT won_date FROM raw_closed_deals
), texts AS (
    SELECT v, count(*) AS occurrences, '([01]\d|2[0-3])' AS hh, '[0-5]\d' AS mm FROM cells WHERE v <> '' GROUP BY v
), parsed AS (
    SELECT v, occurrences, CASE
        WHEN regexp_full_match(v, '\d{4}-\d\d-\d\d([ T]' || hh || ':' || mm || ':' || mm || '(\.\d+)?Z?)?')
            THEN try_cast(v[:19] AS TIMESTAMP)
        WHEN regexp_full_match(v, '\d{4}-\d\d-\d\d[ T]' || hh || ':' || mm || ':' || mm
                                  || '(\.\d+)?[+-]' || hh || ':' || mm)
            THEN try_cast(v[:19] AS TIMESTAMP)
                 - to_minutes(if(v[-6] = '-', -1, 1) * (try_cast(v[-5:-4] AS INT) * 60 + try_cast(v[-2:] AS INT)))
        WHEN regexp_full_match(v, '\d\d/\d\d/\d{4}( ' || hh || ':' || mm || ':' || mm || ')?')
            THEN try_strptime(v, ['%d/%m/%Y', '%d/%m/%Y %H:%M:%S'])
        WHEN regexp_full_match(v, '\d{8}') THEN try_cast(v[:4] || '-' || v[5:6] || '-' || v[7:8] AS TIMESTAMP)
        WHEN regexp_full_match(v, '\d{8}' || hh || mm || mm)
            THEN try_cast(v[:4] || '-' || v[5:6] || '-' || v[7:8]
                          || ' ' || v[9:10] || ':' || v[11:12] || ':' || v[13:] AS TIMESTAMP)
        WHEN regexp_full_match(v, '\d{9,10}') THEN make_timestamp(try_cast(v AS BIGINT) * 1000000)
    END AS t
    FROM texts
)
SELECT v AS raw_value, CASE WHEN year(t) BETWEEN 1970 AND 2105 THEN t END AS parsed_at, occurrences FROM parsed

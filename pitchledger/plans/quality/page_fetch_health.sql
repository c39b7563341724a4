WITH played AS (
    SELECT page_id, count(*) AS cards FROM page_cards WHERE verdict = 'played' GROUP BY page_id
), fetches AS (
    SELECT url, cards, make_timestamp(epoch_us(fetched_at)) AS fetched,
           http_status IS NULL OR http_status >= 400 OR html IS NULL AS failed,
           lag(cards IGNORE NULLS) OVER in_order AS cards_before,
           lead(cards IGNORE NULLS) OVER in_order AS cards_after
    FROM result_pages LEFT JOIN played USING (page_id)
    WINDOW in_order AS (PARTITION BY url ORDER BY fetched_at, page_id)
)
SELECT url, count(*) AS fetches,
       count(*) FILTER (failed) AS failed_fetches,
       count(*) FILTER (NOT failed AND cards IS NULL) AS empty_fetches,
       max(fetched) FILTER (cards IS NOT NULL) AS last_good_at,
       max(cards) FILTER (cards_after IS NULL) AS last_good_cards,
       count(*) FILTER (cards IS NULL AND cards_after IS NULL) AS bad_since,
       count(*) FILTER (cards < cards_before) AS shrunk
FROM fetches
GROUP BY url

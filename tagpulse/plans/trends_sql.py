"""Cross-check SQL (DuckDB dialect) for the hashtag trend jobs, over tables registered as views
under their names. Each statement states what its job returns in plain set-based SQL, without
the pane and sketch strategies the Spark jobs use, and serves as an independent check of them.
Timestamps are returned as UTC ``TIMESTAMP`` values.
"""

# Hashtag occurrences: U+0020 split, non-empty tokens starting with '#', every row counts.
_TAGS = """tags AS (
  SELECT post_id, ts, received_at, tag FROM (
    SELECT post_id, ts, received_at, unnest(string_split(text, ' ')) AS tag
    FROM posts WHERE text IS NOT NULL)
  WHERE starts_with(tag, '#'))"""

# Occurrences per 10-second window sliding by 2 seconds on event time; e * 2 s is the end.
_WC = _TAGS + """,
wc AS (
  SELECT epoch_us(ts) // 2000000 + i AS e, tag, count(*) AS n
  FROM tags, range(1, 6) AS r(i) WHERE ts IS NOT NULL GROUP BY ALL)"""

_RANKED = _WC + """,
ranked AS (SELECT e, tag, n, row_number() OVER (PARTITION BY e ORDER BY n DESC, tag) AS rnk FROM wc)"""

_SPINE = """bounds AS (
  SELECT min(epoch_us(ts) // 2000000) + 1 AS lo, max(epoch_us(ts) // 2000000) + 5 AS hi
  FROM posts WHERE ts IS NOT NULL),
spine AS (SELECT unnest(generate_series(lo, hi)) AS e FROM bounds WHERE lo IS NOT NULL)"""

_SUMMARY = _RANKED + ",\n" + _SPINE + """,
summary AS (
  SELECT s.e, coalesce(d.n_distinct, 0) AS n_distinct, t.tag AS top_tag, t.n AS top_n
  FROM spine s
  LEFT JOIN (SELECT e, count(*) AS n_distinct FROM wc GROUP BY e) d USING (e)
  LEFT JOIN (SELECT e, tag, n FROM ranked WHERE rnk = 1) t USING (e))"""

EXTRACT_HASHTAGS_SQL = "WITH " + _TAGS + """
SELECT post_id, ts::TIMESTAMP AS ts, tag FROM tags WHERE ts IS NOT NULL"""

WINDOW_TAG_COUNTS_SQL = "WITH " + _WC + """
SELECT make_timestamp(e * 2000000) AS window_end, tag, n FROM wc"""

TUMBLING_TAG_COUNTS_SQL = "WITH " + _TAGS + """
SELECT make_timestamp((epoch_us(ts) // 2000000 + 1) * 2000000) AS window_end, tag, count(*) AS n
FROM tags WHERE ts IS NOT NULL GROUP BY ALL"""

RANK_TAGS_SQL = "WITH " + _RANKED + """
SELECT make_timestamp(e * 2000000) AS window_end, tag, n, rnk::INTEGER AS rnk FROM ranked"""

TOP_TAGS_SQL = "WITH " + _RANKED + """
SELECT make_timestamp(e * 2000000) AS window_end, tag, n, rnk::INTEGER AS rnk FROM ranked WHERE rnk = 1"""

TOP_TAGS_K10_SQL = "WITH " + _RANKED + """
SELECT make_timestamp(e * 2000000) AS window_end, tag, n, rnk::INTEGER AS rnk FROM ranked WHERE rnk <= 10"""

TREND_SUMMARY_SQL = "WITH " + _SUMMARY + """
SELECT make_timestamp(e * 2000000) AS window_end, n_distinct, top_tag, top_n FROM summary"""

WINDOW_DISTINCT_TAGS_SQL = "WITH " + _SUMMARY + """
SELECT make_timestamp(e * 2000000) AS window_end, n_distinct FROM summary"""

ANNOUNCEMENTS_SQL = "WITH " + _SUMMARY + """
SELECT make_timestamp(e * 2000000) AS window_end,
       n_distinct::VARCHAR || 'tweets analyzed in 10 seconds window' AS message FROM summary"""

TREND_REPORT_SQL = "WITH " + _SUMMARY + """
SELECT make_timestamp(e * 2000000) AS window_end, 1 AS line_no,
       'Popular topics in last 10 seconds (' || n_distinct::VARCHAR || ' total):' AS line FROM summary
UNION ALL
SELECT make_timestamp(e * 2000000), 2, top_tag || ' (' || top_n::VARCHAR || ' tweets)'
FROM summary WHERE top_tag IS NOT NULL"""

# Words for keyword matching: lower-cased, split on runs of non-letter, non-digit, non-'_'.
_TERMS = r"""terms AS (
  SELECT DISTINCT list_filter(regexp_split_to_array(lower(term), '[^\p{L}\p{N}_]+'), lambda w: w <> '') AS tw
  FROM track_terms),
kept AS (
  SELECT p.* FROM posts p
  WHERE (SELECT count(*) FROM track_terms) = 0
     OR (p.text IS NOT NULL AND EXISTS (
          SELECT 1 FROM terms WHERE len(tw) > 0 AND list_has_all(
            list_transform(list_filter(regexp_split_to_array(p.text, '[^\p{L}\p{N}_]+'), lambda w: w <> ''), lambda w: lower(w)), tw))))"""

KEYWORD_FILTER_SQL = "WITH " + _TERMS + """
SELECT post_id, ts::TIMESTAMP AS ts, received_at::TIMESTAMP AS received_at, author_id, lang, text FROM kept"""

KEYWORD_TREND_SUMMARY_SQL = "WITH " + _TERMS + """,
ktags AS (
  SELECT ts, tag FROM (SELECT ts, unnest(string_split(text, ' ')) AS tag FROM kept
                       WHERE text IS NOT NULL AND ts IS NOT NULL)
  WHERE starts_with(tag, '#')),
wc AS (SELECT epoch_us(ts) // 2000000 + i AS e, tag, count(*) AS n FROM ktags, range(1, 6) AS r(i) GROUP BY ALL),
ranked AS (SELECT e, tag, n, row_number() OVER (PARTITION BY e ORDER BY n DESC, tag) AS rnk FROM wc),
""" + _SPINE + """
SELECT make_timestamp(s.e * 2000000) AS window_end, coalesce(d.n_distinct, 0) AS n_distinct,
       t.tag AS top_tag, t.n AS top_n
FROM spine s
LEFT JOIN (SELECT e, count(*) AS n_distinct FROM wc GROUP BY e) d USING (e)
LEFT JOIN (SELECT e, tag, n FROM ranked WHERE rnk = 1) t USING (e)"""

WINDOW_POST_COUNTS_SQL = "WITH " + _WC + ",\n" + _SPINE + """,
rows_ AS (
  SELECT epoch_us(ts) // 2000000 + i AS e,
         len(list_filter(coalesce(string_split(text, ' '), []), lambda t: starts_with(t, '#'))) AS k
  FROM posts, range(1, 6) AS r(i) WHERE ts IS NOT NULL),
agg AS (SELECT e, count(*) AS n_posts, count(*) FILTER (WHERE k > 0) AS n_tagged, sum(k) AS n_tags
        FROM rows_ GROUP BY e)
SELECT make_timestamp(s.e * 2000000) AS window_end, coalesce(a.n_posts, 0) AS n_posts,
       coalesce(a.n_tagged, 0) AS n_tagged, coalesce(a.n_tags, 0)::BIGINT AS n_tags,
       coalesce(d.n_distinct, 0) AS n_distinct
FROM spine s LEFT JOIN agg a USING (e)
LEFT JOIN (SELECT e, count(*) AS n_distinct FROM wc GROUP BY e) d USING (e)"""

AUTHOR_SHARE_OF_TAGS_SQL = "WITH " + _SPINE + """,
written AS (
  SELECT epoch_us(ts) // 2000000 + i AS e, author_id,
         sum(len(list_filter(string_split(text, ' '), lambda t: starts_with(t, '#')))) AS n
  FROM posts, range(1, 6) AS r(i) WHERE ts IS NOT NULL AND text IS NOT NULL GROUP BY ALL HAVING n > 0),
top AS (SELECT e, author_id, n FROM written WHERE author_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY e ORDER BY n DESC, author_id) = 1)
SELECT make_timestamp(s.e * 2000000) AS window_end, coalesce(a.n, 0)::BIGINT AS n_tags,
       t.author_id AS top_author, t.n::BIGINT AS top_author_n, t.n / a.n AS share
FROM spine s LEFT JOIN (SELECT e, sum(n) AS n FROM written GROUP BY e) a USING (e) LEFT JOIN top t USING (e)"""

TIED_TOP_WINDOWS_SQL = "WITH " + _WC + """,
mx AS (SELECT e, max(n) AS top_n FROM wc GROUP BY e)
SELECT make_timestamp(e * 2000000) AS window_end, top_n, count(*)::INTEGER AS n_tied,
       list_sort(list(tag)) AS tags
FROM wc JOIN mx USING (e) WHERE n = top_n GROUP BY e, top_n HAVING count(*) >= 2"""

TOP_TAG_STREAKS_SQL = "WITH " + _RANKED + """,
lead_ AS (SELECT e, tag, n FROM ranked WHERE rnk = 1),
runs AS (SELECT e, tag, n, e - row_number() OVER (PARTITION BY tag ORDER BY e) AS grp FROM lead_)
SELECT make_timestamp(min(e) * 2000000) AS first_end, make_timestamp(max(e) * 2000000) AS last_end,
       tag, count(*) AS n_windows, max(n) AS peak_n
FROM runs GROUP BY tag, grp"""

RISING_TAGS_SQL = "WITH " + _WC + """,
grown AS (
  SELECT c.e, c.tag, c.n, coalesce(p.n, 0) AS prev_n, c.n - coalesce(p.n, 0) AS delta
  FROM wc c LEFT JOIN wc p ON p.e = c.e - 1 AND p.tag = c.tag
  WHERE c.n - coalesce(p.n, 0) > 0)
SELECT make_timestamp(e * 2000000) AS window_end, rnk::INTEGER AS rnk, tag, n, prev_n, delta
FROM (SELECT *, row_number() OVER (PARTITION BY e ORDER BY delta DESC, tag) AS rnk FROM grown)
WHERE rnk <= 10"""

TAG_LIFETIME_SQL = "WITH " + _RANKED + """,
top AS (SELECT e, tag, e - row_number() OVER (PARTITION BY tag ORDER BY e) AS grp
        FROM ranked WHERE rnk <= 10),
runs AS (SELECT tag, grp, count(*) AS len, min(e) AS lo, max(e) AS hi FROM top GROUP BY tag, grp),
best AS (SELECT tag, len, hi FROM runs
         QUALIFY row_number() OVER (PARTITION BY tag ORDER BY len DESC, hi) = 1)
SELECT r.tag, sum(r.len)::BIGINT AS n_windows, make_timestamp(min(r.lo) * 2000000) AS first_end,
       make_timestamp(max(r.hi) * 2000000) AS last_end, any_value(b.len)::BIGINT AS longest_run,
       make_timestamp(any_value(b.hi) * 2000000) AS longest_run_end
FROM runs r JOIN best b USING (tag) GROUP BY r.tag"""

TAG_FIRST_SEEN_SQL = "WITH " + _TAGS + """,
t AS (SELECT * FROM tags WHERE ts IS NOT NULL),
firsts AS (SELECT tag, min(ts) AS first_ts FROM t GROUP BY tag)
SELECT f.tag, f.first_ts::TIMESTAMP AS first_ts,
       (SELECT min(post_id) FROM t WHERE t.tag = f.tag AND t.ts = f.first_ts) AS first_post_id,
       make_timestamp((epoch_us(f.first_ts) // 2000000 + 1) * 2000000) AS first_window_end,
       (SELECT count(*) FROM t WHERE t.tag = f.tag) AS n_total,
       (SELECT count(DISTINCT post_id) FROM t WHERE t.tag = f.tag) AS n_posts
FROM firsts f"""

TAG_CASE_VARIANTS_SQL = "WITH " + _TAGS + """,
per_tag AS (SELECT tag, count(*) AS n FROM tags WHERE ts IS NOT NULL GROUP BY tag)
SELECT lower(tag) AS folded_tag, count(*)::INTEGER AS n_variants, list_sort(list(tag)) AS variants,
       sum(n)::BIGINT AS n_total
FROM per_tag GROUP BY lower(tag) HAVING count(*) >= 2"""

ARRIVAL_VS_EVENT_TOP_TAGS_SQL = "WITH " + _TAGS + """,
arr AS (SELECT epoch_us(received_at) // 2000000 + i AS e, tag, count(*) AS n
        FROM tags, range(1, 6) AS r(i) GROUP BY ALL),
evt AS (SELECT epoch_us(ts) // 2000000 + i AS e, tag, count(*) AS n
        FROM tags, range(1, 6) AS r(i) WHERE ts IS NOT NULL GROUP BY ALL),
a1 AS (SELECT e, tag, n FROM arr QUALIFY row_number() OVER (PARTITION BY e ORDER BY n DESC, tag) = 1),
e1 AS (SELECT e, tag, n FROM evt QUALIFY row_number() OVER (PARTITION BY e ORDER BY n DESC, tag) = 1)
SELECT make_timestamp(coalesce(a1.e, e1.e) * 2000000) AS window_end, a1.tag AS arrival_tag,
       a1.n AS arrival_n, e1.tag AS event_tag, e1.n AS event_n, coalesce(a1.tag = e1.tag, false) AS same
FROM a1 FULL JOIN e1 ON a1.e = e1.e"""

BATCH_PREVIEW_SQL = """
SELECT make_timestamp((epoch_us(received_at) // 2000000 + 1) * 2000000) AS batch_end, rn::INTEGER AS rn,
       post_id, received_at::TIMESTAMP AS received_at, text
FROM (SELECT *, row_number() OVER (PARTITION BY epoch_us(received_at) // 2000000
                                   ORDER BY received_at, post_id) AS rn FROM posts)
WHERE rn <= 10"""

ARRIVAL_BATCH_SIZES_SQL = """
WITH b AS (SELECT min(epoch_us(received_at) // 2000000) + 1 AS lo,
                  max(epoch_us(received_at) // 2000000) + 1 AS hi FROM posts),
spine AS (SELECT unnest(generate_series(lo, hi)) AS e FROM b),
agg AS (
  SELECT epoch_us(received_at) // 2000000 + 1 AS e, count(*) AS n_rows,
         sum(len(list_filter(coalesce(string_split(text, ' '), []), lambda t: starts_with(t, '#')))) AS n_tags,
         sum(coalesce(octet_length(encode(text)), 0)) AS text_bytes
  FROM posts GROUP BY 1)
SELECT make_timestamp(e * 2000000) AS batch_end, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_tags, 0)::BIGINT AS n_tags, coalesce(text_bytes, 0)::BIGINT AS text_bytes
FROM spine LEFT JOIN agg USING (e)"""

ARRIVAL_LAG_PROFILE_SQL = """
SELECT make_timestamp(epoch_us(received_at) // 60000000 * 60000000) AS minute, count(*) AS n_rows,
       count(*) FILTER (WHERE lag > 10) AS n_late, max(lag) AS max_lag_seconds,
       avg(lag) AS mean_lag_seconds
FROM (SELECT received_at, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lag FROM posts WHERE ts IS NOT NULL)
GROUP BY 1"""

DUPLICATE_DELIVERIES_SQL = """
SELECT post_id, count(*) AS n_rows, count(DISTINCT received_at) AS n_arrivals,
       min(received_at)::TIMESTAMP AS first_received_at, max(received_at)::TIMESTAMP AS last_received_at
FROM posts GROUP BY post_id HAVING count(*) > 1"""

INVALID_POSTS_SQL = """
SELECT DISTINCT post_id, received_at::TIMESTAMP AS received_at,
       CASE WHEN ts IS NULL THEN 'null_ts' ELSE 'null_text' END AS reason
FROM posts WHERE ts IS NULL OR text IS NULL"""

INGEST_POSTS_SQL = """
SELECT post_id, ts::TIMESTAMP AS ts, received_at::TIMESTAMP AS received_at, author_id, lang, text
FROM posts WHERE ts IS NOT NULL AND text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1"""

# Arrival-time trend summary with its announcement, as the live job emits it.
_ARRIVAL_SUMMARY = _TAGS + """,
wc AS (SELECT epoch_us(received_at) // 2000000 + i AS e, tag, count(*) AS n
       FROM tags, range(1, 6) AS r(i) GROUP BY ALL),
ranked AS (SELECT e, tag, n, row_number() OVER (PARTITION BY e ORDER BY n DESC, tag) AS rnk FROM wc),
bounds AS (SELECT min(epoch_us(received_at) // 2000000) + 1 AS lo,
                  max(epoch_us(received_at) // 2000000) + 5 AS hi FROM posts),
spine AS (SELECT unnest(generate_series(lo, hi)) AS e FROM bounds),
summary AS (
  SELECT s.e, coalesce(d.n_distinct, 0) AS n_distinct, t.tag AS top_tag, t.n AS top_n
  FROM spine s
  LEFT JOIN (SELECT e, count(*) AS n_distinct FROM wc GROUP BY e) d USING (e)
  LEFT JOIN (SELECT e, tag, n FROM ranked WHERE rnk = 1) t USING (e))"""

TREND_ANNOUNCER_STREAM_SQL = "WITH " + _ARRIVAL_SUMMARY + """
SELECT make_timestamp(e * 2000000) AS window_end, n_distinct, top_tag, top_n,
       n_distinct::VARCHAR || 'tweets analyzed in 10 seconds window' AS message FROM summary"""

DELIVER_ANNOUNCEMENTS_SQL = "WITH " + _ARRIVAL_SUMMARY + """
SELECT make_timestamp(e * 2000000) AS window_end, row_number() OVER (ORDER BY e) AS seq,
       n_distinct::VARCHAR || 'tweets analyzed in 10 seconds window' AS message FROM summary"""

KEYWORD_TREND_ANNOUNCER_STREAM_SQL = "WITH " + _TERMS + """,
ktags AS (
  SELECT received_at, tag FROM (SELECT received_at, unnest(string_split(text, ' ')) AS tag FROM kept
                                WHERE text IS NOT NULL)
  WHERE starts_with(tag, '#')),
wc AS (SELECT epoch_us(received_at) // 2000000 + i AS e, tag, count(*) AS n
       FROM ktags, range(1, 6) AS r(i) GROUP BY ALL),
ranked AS (SELECT e, tag, n, row_number() OVER (PARTITION BY e ORDER BY n DESC, tag) AS rnk FROM wc),
bounds AS (SELECT min(epoch_us(received_at) // 2000000) + 1 AS lo,
                  max(epoch_us(received_at) // 2000000) + 5 AS hi FROM posts),
spine AS (SELECT unnest(generate_series(lo, hi)) AS e FROM bounds)
SELECT make_timestamp(s.e * 2000000) AS window_end, coalesce(d.n_distinct, 0) AS n_distinct,
       t.tag AS top_tag, t.n AS top_n,
       coalesce(d.n_distinct, 0)::VARCHAR || 'tweets analyzed in 10 seconds window' AS message
FROM spine s
LEFT JOIN (SELECT e, count(*) AS n_distinct FROM wc GROUP BY e) d USING (e)
LEFT JOIN (SELECT e, tag, n FROM ranked WHERE rnk = 1) t USING (e)"""


ORIGINAL_TRENDS_SQL = "WITH " + _TAGS + """,
marked AS (
  SELECT ts, tag, post_id NOT IN (SELECT post_id FROM post_refs WHERE kind = 'repost') AS original FROM tags),
counts AS (
  SELECT epoch_us(ts) // 2000000 + i AS e, tag, count(*) AS n, count(*) FILTER (original) AS n_original
  FROM marked, range(1, 6) AS r(i) WHERE ts IS NOT NULL GROUP BY ALL),
""" + _SPINE + """,
a AS (SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY e ORDER BY n DESC, tag) = 1),
o AS (SELECT * FROM counts WHERE n_original > 0
      QUALIFY row_number() OVER (PARTITION BY e ORDER BY n_original DESC, tag) = 1)
SELECT make_timestamp(s.e * 2000000) AS window_end, a.tag AS top_tag, a.n AS top_n, a.n_original AS top_n_original,
       o.tag AS original_tag, o.n_original AS original_n
FROM spine s LEFT JOIN a USING (e) LEFT JOIN o USING (e)"""

RELATED_TAGS_SQL = "WITH " + _TAGS + """,
held AS (SELECT DISTINCT post_id, tag FROM tags WHERE ts IS NOT NULL),
sizes AS (SELECT tag, count(*) AS n FROM held GROUP BY tag),
pairs AS (
  SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both
  FROM held a JOIN held b ON a.post_id = b.post_id AND a.tag < b.tag GROUP BY ALL)
SELECT tag_a, tag_b, n_both, a.n AS n_a, b.n AS n_b, n_both / (a.n + b.n - n_both) AS similarity
FROM pairs JOIN sizes a ON a.tag = tag_a JOIN sizes b ON b.tag = tag_b"""

POST_CASCADES_SQL = """
WITH RECURSIVE refs AS (SELECT DISTINCT * FROM post_refs WHERE ref_post_id IS NOT NULL),
below AS (
  SELECT ref_post_id AS root, post_id, kind, 1 AS depth FROM refs WHERE ref_post_id NOT IN (SELECT post_id FROM refs)
  UNION ALL
  SELECT b.root, r.post_id, r.kind, b.depth + 1 FROM below b JOIN refs r ON r.ref_post_id = b.post_id)
SELECT root AS root_post_id, count(DISTINCT b.post_id) AS n_posts,
       count(DISTINCT b.post_id) FILTER (kind = 'repost') AS n_reposts, max(depth)::BIGINT AS max_depth,
       count(DISTINCT author_id) AS n_authors
FROM below b LEFT JOIN posts p ON p.post_id = b.post_id GROUP BY root"""

COORDINATED_ACCOUNTS_SQL = """
WITH first AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
r AS (SELECT DISTINCT ref_post_id, author_id, epoch_us(ts) AS us FROM post_refs JOIN first USING (post_id)
      WHERE kind = 'repost' AND ref_post_id IS NOT NULL AND ts IS NOT NULL),
sizes AS (SELECT author_id, count(DISTINCT ref_post_id) AS n FROM r GROUP BY author_id),
met AS (
  SELECT a.author_id AS author_a, b.author_id AS author_b, count(DISTINCT ref_post_id) AS n_posts
  FROM r a JOIN r b USING (ref_post_id)
  WHERE a.author_id < b.author_id AND abs(a.us - b.us) <= 10000000 GROUP BY ALL)
SELECT author_a, author_b, n_posts, n_posts / least(a.n, b.n) AS overlap
FROM met JOIN sizes a ON a.author_id = author_a JOIN sizes b ON b.author_id = author_b WHERE n_posts > 1"""

ENRICHED_POSTS_SQL = r"""
WITH clean AS (SELECT * FROM posts WHERE ts IS NOT NULL AND text IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
refs AS (SELECT DISTINCT post_id, kind, ref_post_id FROM post_refs),
terms AS (SELECT term_id, list_filter(regexp_split_to_array(lower(term), '[^\p{L}\p{N}_]+'), lambda w: w <> '') AS tw FROM track_terms),
split AS (SELECT post_id, list_transform(regexp_split_to_array(text, '[^\p{L}\p{N}_]+'), lambda w: lower(w)) AS pw FROM clean),
found AS (SELECT post_id, list(term_id ORDER BY term_id) AS term_ids FROM split, terms
          WHERE len(tw) > 0 AND list_has_all(pw, tw) GROUP BY post_id),
passed AS (SELECT ref_post_id AS post_id, count(*) FILTER (kind = 'repost') AS n_reposts, count(*) FILTER (kind = 'reply') AS n_replies
           FROM refs WHERE ref_post_id IS NOT NULL GROUP BY ALL)
SELECT c.post_id, ts::TIMESTAMP AS ts, author_id, lang, text,
       list_filter(string_split(text, ' '), lambda t: starts_with(t, '#')) AS tags, coalesce(term_ids, []) AS term_ids,
       kind, ref_post_id, coalesce(n_reposts, 0) AS n_reposts, coalesce(n_replies, 0) AS n_replies
FROM clean c LEFT JOIN found USING (post_id) LEFT JOIN refs r ON r.post_id = c.post_id LEFT JOIN passed p ON p.post_id = c.post_id"""

"""Reference SQL (DuckDB) for the review reports."""

from emporia.plans.sql_text import number, strip

REVIEW_TERMS_BY_SCORE_SQL = rf"""WITH newest AS (
    SELECT *, row_number() OVER (
        PARTITION BY {strip('review_id')}, {strip('order_id')}
        ORDER BY ingestion_timestamp DESC, source_file DESC, review_id NULLS FIRST, order_id NULLS FIRST,
                 review_score NULLS FIRST, review_comment_title NULLS FIRST, review_comment_message NULLS FIRST,
                 review_creation_date NULLS FIRST, review_answer_timestamp NULLS FIRST) AS place
    FROM reviews),
terms AS (
    SELECT {number('review_score')} AS score, unnest(list_distinct(list_transform(
        regexp_extract_all(concat(review_comment_title, ' ', review_comment_message), '\p{{L}}[\p{{L}}\p{{M}}]*'),
        lambda t: lower(t)))) AS term
    FROM newest WHERE place = 1 AND {number('review_score')} IS NOT NULL)
SELECT term, count(*)::BIGINT AS reviews, count_if(score <= 2)::BIGINT AS low_reviews,
       count_if(score <= 2) / count(*) AS low_share, avg(score) AS avg_score
FROM terms GROUP BY 1"""

-- Ratings, distinct titles and mean score of every user who has at least :min_items ratings.
WITH totals AS (
    SELECT
        user_id,
        count(*) AS n_ratings,
        count(DISTINCT anime_id) AS n_titles,
        avg(score) AS mean_score
    FROM ratings
    GROUP BY user_id
)
SELECT user_id, user_name, n_ratings, n_titles, mean_score
FROM users JOIN totals USING (user_id)
WHERE n_ratings >= :min_items;

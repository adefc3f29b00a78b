-- Ratings of the 100 most-rated titles, by the users who have 5 to 100 of them.
CREATE OR REPLACE TABLE ratings_filtered AS
WITH known AS (
    SELECT anime_id, user_id, score FROM ratings WHERE user_id IS NOT NULL
),
most_rated AS (
    SELECT anime_id FROM known GROUP BY anime_id ORDER BY count(*) DESC, anime_id LIMIT 100
),
candidates AS (
    SELECT /*+ BROADCAST(most_rated) */ * FROM known SEMI JOIN most_rated USING (anime_id)
),
activity AS (
    SELECT user_id, count(*) AS num_items FROM candidates GROUP BY user_id
),
in_band AS (
    SELECT user_id FROM activity WHERE num_items BETWEEN 5 AND 100
),
-- The band removes these users anyway. Removing them first keeps their rows out of its shuffle.
heaviest AS (
    SELECT user_id FROM activity WHERE num_items > 100 ORDER BY num_items DESC, user_id LIMIT 10000
)
SELECT /*+ BROADCAST(heaviest) */ anime_id, user_id, score
FROM candidates
ANTI JOIN heaviest USING (user_id)
SEMI JOIN in_band USING (user_id);

-- Score requests whose user and whose movie each occur somewhere in the rating log.
SELECT request_id, user_id, movie_id, ts
FROM score_requests s
WHERE EXISTS (SELECT 1 FROM ratings r WHERE r.user_id IS NOT DISTINCT FROM s.user_id)
  AND EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id IS NOT DISTINCT FROM s.movie_id)

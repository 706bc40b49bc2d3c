-- uses: layers
SELECT user_id, name, email, created_at::TIMESTAMP AS created_at, ingested_at AS _ingested_at
FROM first_users

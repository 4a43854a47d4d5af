-- uses: fact_subscriptions_clean
SELECT subscription_id, user_id, NOT is_known_user AS unknown_user, NOT is_price_valid AS bad_price,
       NOT is_duration_valid_clean AS bad_duration
FROM fact_subscriptions_clean
WHERE NOT (is_known_user AND is_price_valid AND is_duration_valid_clean)

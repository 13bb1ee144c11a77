SELECT promo_id, discount, start_date, end_date, campaign_type FROM exported_promotions

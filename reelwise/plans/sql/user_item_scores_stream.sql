SELECT * FROM user_item_scores

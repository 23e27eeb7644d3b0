SELECT * FROM seller_performance WHERE seller_id = '7c1e5a90d34b48f2a6e0b95d1f38c274'

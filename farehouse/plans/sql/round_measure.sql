SELECT tip_amount, total_amount, round(tip_share, 4) AS tip_rate FROM yellow

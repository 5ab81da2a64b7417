SELECT tip_amount, total_amount, tip_share AS tip_rate FROM yellow

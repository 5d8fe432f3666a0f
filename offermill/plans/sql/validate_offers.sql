SELECT * EXCLUDE (data_quality, price_rub) FROM {flagged_offers}

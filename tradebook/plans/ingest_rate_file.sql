SELECT ts, quote, usd_rate FROM rates

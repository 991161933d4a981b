SELECT date, symbol, open, high, low, close, volume FROM (${typed_history})

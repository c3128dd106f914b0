-- One row per candle of every distinct landed page; values keep their JSON text.
SELECT symbol, dt, page, fetched_at, CAST(i AS INTEGER) AS pos,
       CAST(arr[i + 1][1] AS BIGINT) AS open_time,
       arr[i + 1][2] AS open, arr[i + 1][3] AS high, arr[i + 1][4] AS low, arr[i + 1][5] AS close,
       arr[i + 1][6] AS volume, arr[i + 1][8] AS quote_volume, CAST(arr[i + 1][9] AS BIGINT) AS trades,
       arr[i + 1][10] AS taker_base, arr[i + 1][11] AS taker_quote,
       make_timestamp(CAST(arr[i + 1][1] AS BIGINT) * 1000) AS minute
FROM (SELECT DISTINCT symbol, dt, page, fetched_at, json_transform(body, '[["VARCHAR"]]') AS arr FROM candle_pages) p,
     range(len(arr)) t(i)

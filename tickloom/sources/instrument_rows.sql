-- One typed row per (response, listed symbol); the later element of a repeated symbol wins and the
-- last filter of a repeated type wins.
SELECT response_id, snapshot_date, fetched_at, symbol, status, base_asset, quote_asset, base_precision,
       quote_precision, spot_trading_allowed, margin_trading_allowed,
       TRY_CAST(pf ->> 'tickSize' AS DECIMAL(38, 12)) AS tick_size,
       TRY_CAST(pf ->> 'minPrice' AS DECIMAL(38, 12)) AS min_price,
       TRY_CAST(pf ->> 'maxPrice' AS DECIMAL(38, 12)) AS max_price,
       TRY_CAST(ls ->> 'stepSize' AS DECIMAL(38, 12)) AS step_size,
       TRY_CAST(ls ->> 'minQty' AS DECIMAL(38, 12)) AS min_qty,
       TRY_CAST(ls ->> 'maxQty' AS DECIMAL(38, 12)) AS max_qty,
       TRY_CAST(nf ->> 'minNotional' AS DECIMAL(38, 12)) AS min_notional,
       TRY_CAST(nf ->> 'maxNotional' AS DECIMAL(38, 12)) AS max_notional
FROM (
  SELECT response_id, snapshot_date, fetched_at, pos,
         e ->> 'symbol' AS symbol, e ->> 'status' AS status, e ->> 'baseAsset' AS base_asset,
         e ->> 'quoteAsset' AS quote_asset, TRY_CAST(e ->> 'baseAssetPrecision' AS INTEGER) AS base_precision,
         TRY_CAST(e ->> 'quotePrecision' AS INTEGER) AS quote_precision,
         TRY_CAST(e ->> 'isSpotTradingAllowed' AS BOOLEAN) AS spot_trading_allowed,
         TRY_CAST(e ->> 'isMarginTradingAllowed' AS BOOLEAN) AS margin_trading_allowed,
         list_filter(json_extract(e, '$.filters[*]'), lambda f: f ->> 'filterType' = 'PRICE_FILTER')[-1] AS pf,
         list_filter(json_extract(e, '$.filters[*]'), lambda f: f ->> 'filterType' = 'LOT_SIZE')[-1] AS ls,
         list_filter(json_extract(e, '$.filters[*]'), lambda f: f ->> 'filterType' = 'NOTIONAL')[-1] AS nf,
         row_number() OVER (PARTITION BY response_id, e ->> 'symbol' ORDER BY pos DESC) AS rn
  FROM (SELECT response_id, snapshot_date, fetched_at, i AS pos,
               json_extract(CAST(body AS JSON), '$.symbols[' || i || ']') AS e
        FROM instrument_responses, range(CAST(json_array_length(CAST(body AS JSON), '$.symbols') AS BIGINT)) t(i)))
WHERE rn = 1

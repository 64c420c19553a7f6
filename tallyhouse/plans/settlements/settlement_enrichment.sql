SELECT settlement_id, merchant_id,
       make_timestamp(epoch_us(try_cast(trim(settlement_ts) AS TIMESTAMPTZ))) AS settlement_ts,
       gross_amount, fee_amount, settlement_status, merchant_name, coalesce(city, 'Unknown') AS city, risk_score,
       concat_ws(' - ', merchant_name, coalesce(city, 'Unknown')) AS merchant_label,
       gross_amount - fee_amount AS net_amount
FROM settlements JOIN merchants USING (merchant_id)

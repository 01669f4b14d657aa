-- Indexes with more than one distinct record (NULLs equal).
SELECT validatorindex, count(*) AS distinct_rows, CAST(sum(n) AS BIGINT) AS total_rows
FROM (SELECT activationeligibilityepoch, activationepoch, balance, effectivebalance, exitepoch,
             lastattestationslot, name, pubkey, slashed, status, validatorindex, withdrawableepoch,
             withdrawalcredentials, count(*) AS n
      FROM validator_records WHERE validatorindex IS NOT NULL GROUP BY ALL) r
GROUP BY validatorindex HAVING count(*) > 1

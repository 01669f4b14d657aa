-- Deposits with '0x' + lower-case hex keys, repeats kept.
SELECT block_number, block_time, '0x' || lower(substr(depositor, 3)) AS depositor, '0x' || lower(substr(validator, 3)) AS validator,
       '0x' || lower(substr(withdrawal_credential, 3)) AS withdrawal_credential
FROM deposits

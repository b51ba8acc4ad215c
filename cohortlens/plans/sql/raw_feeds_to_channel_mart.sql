WITH accounts AS (FROM ({{ingest_account_lines}}) WHERE status = 'ok'),
    channel_log AS (FROM ({{parsed_channel_messages}}) WHERE status = 'ok')
FROM ({{policy_by_channel}})

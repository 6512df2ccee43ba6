-- Every stored row of the event log.
SELECT time_ms, player_uid, log_id, logtype, server_id, match_id, ingest_ms, client_ver, detail
FROM game_log

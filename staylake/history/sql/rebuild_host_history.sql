{daily_history_of host}

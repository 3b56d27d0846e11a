{daily_history_of listing}

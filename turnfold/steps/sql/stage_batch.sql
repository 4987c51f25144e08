SELECT * FROM loaded_sessions

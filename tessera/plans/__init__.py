"""Jobs: one function per job, taking a session and a folder of tables."""

-- Every load made by profiles_pipe.
SELECT * FROM load_log WHERE pipe_name = 'profiles_pipe'

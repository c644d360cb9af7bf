$request_windows

SELECT t, y, status, body FROM responses

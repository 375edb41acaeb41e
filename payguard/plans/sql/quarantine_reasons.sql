SELECT * FROM quarantine

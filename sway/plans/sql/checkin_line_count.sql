-- Number of lines of the check-in file.
SELECT count(*) AS lines FROM checkin_lines

SELECT * FROM death_records WHERE starts_with(CAUSABAS, 'J10') OR starts_with(CAUSABAS, 'J11')

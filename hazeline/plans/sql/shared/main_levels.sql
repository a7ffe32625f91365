avg(reading_value) FILTER (substance = 'PM2.5') AS pm25,
avg(reading_value) FILTER (substance = 'PM10') AS pm10,
avg(reading_value) FILTER (substance = 'NO2') AS no2,
avg(reading_value) FILTER (substance = 'CO') AS co,
avg(reading_value) FILTER (substance = 'O3') AS o3,
avg(reading_value) FILTER (substance = 'SO2') AS so2

SELECT style, movement, amount, rank() OVER (ORDER BY amount DESC) AS place FROM movement_styles

from barrelbook.cli import main

main()

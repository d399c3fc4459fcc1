from hourcast.cli import main

main()
